-- The relations that every SQL definition may use. Timestamps are UTC clock times.
WITH event_times AS NOT MATERIALIZED (
    SELECT event_date,
        try_cast(regexp_extract(event_date, '^.{10}(T[\d:.]+)?') AS timestamp)
            - to_hours(coalesce(try_cast(regexp_extract(event_date, 'T.*([+-]\d\d):\d\d$', 1) AS int), 0))
            - to_minutes(coalesce(try_cast(regexp_replace(event_date, '.*T.*([+-])\d\d:', '\1') AS int), 0)) AS seen_at
    FROM (SELECT event_date FROM occurrences UNION SELECT event_date FROM occurrence_revisions)
    WHERE regexp_full_match(event_date, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d(:\d\d(\.\d{3})?)?(Z|[+-]\d\d:\d\d)?)?')
),
sightings AS NOT MATERIALIZED (
    SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at),
        seen_at::date AS seen_on,
        year(seen_at)::int AS survey_year,
        [event_year, if(NOT isnan(event_month), event_month, 6), if(NOT isnan(event_day), event_day, 15)] AS parts,
        CASE WHEN event_year BETWEEN 1 AND 9999 AND parts[1] % 1 = 0 AND parts[2] % 1 = 0 AND parts[3] % 1 = 0
            THEN try(make_date(parts[1]::int, parts[2]::int, parts[3]::int))
        END AS parts_date,
        coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS located,
        regexp_replace(regexp_replace(scientific_name, '[\s\pZ]*\([^)]*\)', '', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
            AS name_deleted,
        regexp_replace(name_deleted, '[\s\pZ]+', ' ', 'g') AS clean_name,
        regexp_replace(
            regexp_replace(scientific_name, '[\s\pZ]*\([^)]+\)[\s\pZ]*', ' ', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'
        ) AS name_spaced,
        regexp_replace(taxon_order, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS trimmed_order,
        if(trimmed_order IN ('Chiroptera', 'Monotremata'), trimmed_order, 'other') AS mammal_group,
        if(taxon_class = 'Mammalia', 'Mammalia_' || mammal_group, taxon_class) AS class_label,
        coalesce(taxon_class = 'Mammalia' AND trimmed_order IN ('Artiodactyla', 'Carnivora', 'Lagomorpha'), false)
            AS exotic_mammal,
        coalesce(regexp_full_match(lower(sensitivity), '[\s\pZ]*alreadygeneralised[\s\pZ]*'), false) AS flagged,
        coalesce(
            taxon_rank = 'species' AND establishment_means IS DISTINCT FROM 'introduced' AND event_year >= 1970
            AND NOT isnan(event_year) AND seen_at IS NOT NULL AND scientific_name IS NOT NULL,
            false
        ) AS fits_timeline
    FROM occurrences LEFT JOIN event_times USING (event_date)
),
mappable AS NOT MATERIALIZED (
    SELECT loaded_at, scientific_name, vernacular_name, taxon_class, taxon_order, taxon_family,
        seen_on::text AS event_date, if(isnan(event_year), NULL, event_year) AS event_year,
        if(isnan(event_month), NULL, event_month) AS event_month, if(isnan(event_day), NULL, event_day) AS event_day,
        data_resource_name, recorded_by, sampling_protocol, latitude, longitude,
        data_generalizations, locality, verbatim_locality
    FROM sightings
    WHERE NOT isnan(latitude) AND NOT isnan(longitude)
),
revisions AS NOT MATERIALIZED (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(revised_at)) AS revised_at) FROM occurrence_revisions
),
deciding_revisions AS NOT MATERIALIZED (
    SELECT *, if(record_id IN (SELECT record_id FROM occurrences), 'updated', 'inserted') AS origin
    FROM revisions
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
reserve_edges AS NOT MATERIALIZED (
    SELECT reserve_id, ring[i].lon AS x1, ring[i].lat AS y1,
        ring[i % len(ring) + 1].lon AS x2, ring[i % len(ring) + 1].lat AS y2
    FROM (SELECT *, unnest(range(1, len(ring) + 1)) AS i FROM reserves WHERE len(list_distinct(ring)) >= 3)
),
in_bounding_box AS MATERIALIZED (
    SELECT record_id, reserve_id, latitude, longitude
    FROM occurrences
    JOIN (SELECT reserve_id, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
          FROM reserve_edges GROUP BY ALL)
        ON longitude BETWEEN west AND east AND latitude BETWEEN south AND north
),
containment AS MATERIALIZED (
    SELECT record_id, reserve_id
    FROM in_bounding_box JOIN reserve_edges USING (reserve_id)
    GROUP BY ALL
    HAVING count_if((y1 > latitude) <> (y2 > latitude) AND longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1))
        % 2 = 1
),
reserve_sightings AS NOT MATERIALIZED (SELECT * FROM sightings JOIN containment USING (record_id))
