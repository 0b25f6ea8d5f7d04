-- Existing Thing (description ends in the key) and its Datastream (name ends in "key channel") per channel.
WITH ch AS (SELECT DISTINCT provider, station_key, name AS channel FROM channel_headers WHERE name <> '' AND name <> 'TIMESTAMP'),
th AS (
  SELECT ch.*, (SELECT min(iot_id) FROM sta_entities e
                WHERE e.entity_type = 'Thing' AND ends_with(e.description, ' ' || ch.station_key)) AS thing_iot_id
  FROM ch)
SELECT provider, station_key, channel, thing_iot_id,
       (SELECT min(iot_id) FROM sta_entities e
        WHERE e.entity_type = 'Datastream' AND e.parent_iot_id = th.thing_iot_id
          AND ends_with(e.name, ' ' || th.station_key || ' ' || th.channel)) AS datastream_iot_id
FROM th
