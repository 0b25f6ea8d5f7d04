"""Column expressions that cut fetched bodies into lines and cells.

Every function works on whole columns, so splitting runs inside the JVM on
the executors that hold the documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field with the comma before it: quoted runs, plain text, or a quote that is
# never closed. No character is given back, so long lines take linear time.
_CSV_FIELD = ',((?:"[^"]*+"|[^,"]++|"(?=[^"]*+$))*+)'


def body_lines(content: Column) -> Column:
    """Lines of a body. CRLF or a lone LF ends a line; a final empty line
    (the text after the last line break) is dropped."""
    parts = F.split(content, "\r?\n")
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def unquote(cell: Column) -> Column:
    """Strip the quotes around one CSV field and undo doubled quotes."""
    inner = F.regexp_replace(cell, r'^"(.*)"$', "$1")
    return F.when(cell.rlike(r'^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def csv_cells(line: Column) -> Column:
    """Fields of one comma-separated line, quotes removed."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), F.lit(1)), unquote)


def tab_cells(line: Column) -> Column:
    """Fields of one tab-separated line, quotes removed."""
    return F.transform(F.split(line, "\t"), unquote)


def is_tab_delimited(first_line: Column) -> Column:
    """A body is tab-delimited when its first line has more tabs than commas."""
    return F.regexp_count(first_line, F.lit("\t")) > F.regexp_count(first_line, F.lit(","))


def delimited_cells(line: Column, tabbed: Column) -> Column:
    return F.when(tabbed, tab_cells(line)).otherwise(csv_cells(line))


def first_cell(content: Column) -> Column:
    """First field of the first line, quotes removed."""
    return F.regexp_extract(content, r'^"?([^",\t\r\n]*)', 1)


def drop_trailing_empty(cells: Column) -> Column:
    """Drop one empty last cell (a line that ends with its delimiter)."""
    return F.when((F.size(cells) > 0) & (F.element_at(cells, -1) == ""),
                  F.slice(cells, 1, F.size(cells) - 1)).otherwise(cells)


def space_suffixes(text: Column) -> Column:
    """Every tail of ``text`` that starts right after a space.

    ``"Logger Station K1 Temp"`` -> ``["Station K1 Temp", "K1 Temp", "Temp"]``.
    Turning "ends with ' {x}'" into equality on one of these tails lets such
    matches run as equi-joins instead of nested loops.
    """
    words = F.split(text, " ")
    n = F.size(words)
    tails = F.transform(F.sequence(F.lit(2), n), lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.when(n > 1, tails).otherwise(F.array().cast("array<string>"))
