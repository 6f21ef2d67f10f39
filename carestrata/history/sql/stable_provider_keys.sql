SELECT provider_bk_hash, provider_number, is_new, if(is_new, NULL, provider_sk) AS first_sk, provider_sk
FROM (
    SELECT provider_bk_hash, min_by(provider_number, place) FILTER (place = 1) AS provider_number,
           min(load_timestamp) >= TIMESTAMPTZ '2021-01-01 00:00:00+00' AS is_new,
           row_number() OVER (ORDER BY is_new, provider_bk_hash) AS provider_sk
    FROM clean_provider GROUP BY provider_bk_hash
)
