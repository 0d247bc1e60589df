CASE
    WHEN regexp_full_match(trim({col}), '(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?') THEN
        try(make_timestamp(
            CAST(regexp_extract(trim({col}), '^(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS BIGINT),
            CAST(regexp_extract(trim({col}), '^(\d{1,2})/(\d{1,2})/(\d{4})', 1) AS BIGINT),
            CAST(regexp_extract(trim({col}), '^(\d{1,2})/(\d{1,2})/(\d{4})', 2) AS BIGINT),
            coalesce(TRY_CAST(nullif(regexp_extract(trim({col}), ' (\d{1,2}):(\d{2})', 1), '') AS BIGINT), 0),
            coalesce(TRY_CAST(nullif(regexp_extract(trim({col}), ' (\d{1,2}):(\d{2})', 2), '') AS BIGINT), 0),
            coalesce(TRY_CAST(nullif(regexp_extract(trim({col}), ' (\d{1,2}):(\d{2}):(\d{2})', 3), '') AS DOUBLE), 0)))
    WHEN regexp_full_match(trim({col}), '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2}))?') THEN
        try(make_timestamp(
            CAST(regexp_extract(trim({col}), '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) AS BIGINT),
            CAST(regexp_extract(trim({col}), '^(\d{4})-(\d{1,2})-(\d{1,2})', 2) AS BIGINT),
            CAST(regexp_extract(trim({col}), '^(\d{4})-(\d{1,2})-(\d{1,2})', 3) AS BIGINT),
            coalesce(TRY_CAST(nullif(regexp_extract(trim({col}), '[ T](\d{1,2}):(\d{2}):(\d{2})', 1), '') AS BIGINT), 0),
            coalesce(TRY_CAST(nullif(regexp_extract(trim({col}), '[ T](\d{1,2}):(\d{2}):(\d{2})', 2), '') AS BIGINT), 0),
            coalesce(TRY_CAST(nullif(regexp_extract(trim({col}), '[ T](\d{1,2}):(\d{2}):(\d{2})', 3), '') AS DOUBLE), 0)))
END
