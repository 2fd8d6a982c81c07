-- DuckDB counts edits in bytes, so each accented letter is first mapped to an unused single byte.
WITH cities AS (
    SELECT state, zip, city, regexp_replace(trim(upper(city), ' '), ' +', ' ', 'g') AS spelling,
           count(*) AS loan_count
    FROM loans WHERE state IS NOT NULL AND zip IS NOT NULL AND city IS NOT NULL
    GROUP BY state, zip, city
), accents AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(spelling, '[^\x00-\x7f]')) AS letter FROM cities)
), spellings AS (
    SELECT state, zip, spelling, sum(loan_count) AS weight,
           translate(spelling, (SELECT letters FROM accents), 'abcdefghijklmnopqrstuvwxyz') AS bytes
    FROM cities GROUP BY state, zip, spelling
), choices AS (
    SELECT state, zip, own.spelling,
           first(other.spelling ORDER BY other.weight DESC, other.spelling) AS usual_city
    FROM spellings own JOIN spellings other USING (state, zip)
    WHERE levenshtein(own.bytes, other.bytes) <= 2
    GROUP BY state, zip, own.spelling
)
SELECT state, zip, city, usual_city, loan_count
FROM cities JOIN choices USING (state, zip, spelling)
