-- Every tweet with its time, hashtags and point in the usual form.
WITH t AS (
  SELECT id AS tweet_id, created_at, timestamp_ms, text, entities, place.id AS place_id,
         coordinates.coordinates[1] AS x, coordinates.coordinates[2] AS y,
         try_strptime(created_at, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS iso,
         try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS usual
  FROM tweets),
j AS (
  SELECT t.*, coalesce(NOT (p.bbox[1] <= x AND x <= p.bbox[3] AND p.bbox[2] <= y AND y <= p.bbox[4])
                       AND p.bbox[1] <= y AND y <= p.bbox[3] AND p.bbox[2] <= x AND x <= p.bbox[4], false) AS swapped
  FROM t LEFT JOIN places p ON t.place_id = p.place_id)
SELECT tweet_id,
       CASE WHEN iso IS NOT NULL THEN strftime(iso, '%a %b %d %H:%M:%S +0000 %Y') ELSE created_at END AS created_at,
       coalesce(timestamp_ms, CAST(epoch_ms(coalesce(iso, usual)) AS VARCHAR)) AS timestamp_ms,
       CASE WHEN entities IS NOT NULL THEN [h.text FOR h IN entities.hashtags]
            ELSE [tag FOR tag IN regexp_extract_all(
                    replace(text, '…', '… '),
                    '(?:^|[^\p{L}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+(?:-[\p{L}\p{M}\p{Nd}_]+)*…?)', 1)
                  IF NOT ends_with(tag, '…') AND regexp_matches(tag, '\p{L}')] END AS hashtags,
       CASE WHEN swapped THEN y ELSE x END AS lon, CASE WHEN swapped THEN x ELSE y END AS lat
FROM j
