"""DuckDB reference implementations of the corpus queries that can be expressed in SQL, used to check results in tests."""

WITHOUT_REPEATED_BYTES = """
WITH raw AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
bytes AS (
    SELECT doc_id, place, content[place:place] AS byte,
           if(place + 199 <= octet_length(content), md5_number(content[place:place + 199]), NULL) AS string
    FROM (SELECT *, unnest(range(1, octet_length(content) + 1)) AS place FROM raw)
), repeated AS (SELECT string, true AS repeats FROM bytes GROUP BY string HAVING count(string) > 1),
judged AS (
    SELECT doc_id, place, byte,
           count(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) > 0 AS gone,
           count(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) > 0
               AS previous_gone
    FROM bytes LEFT JOIN repeated USING (string)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (gone AND NOT previous_gone) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM raw LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

WITHOUT_REPEATED_WORDS = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS own FROM documents),
words AS (SELECT doc_id, unnest(own) AS word, generate_subscripts(own, 1) AS place FROM split),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
), marked AS (
    SELECT doc_id, place, word, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM marked
)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_CONTAINMENT = r"""
WITH items AS (
    SELECT DISTINCT regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS item, least(len(item), 5) AS width
    FROM benchmark WHERE len(item) > 0
), sought AS (
    SELECT DISTINCT item, unnest([array_to_string(item[i:i + width - 1], ' ') FOR i IN range(1, len(item) - width + 2)])
               AS shingle
    FROM items
), split AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS own FROM documents),
held AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
               PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS shingle
    FROM (SELECT doc_id, unnest(own) AS word, generate_subscripts(own, 1) AS place FROM split),
         (SELECT DISTINCT width FROM items)
), leaks AS (
    SELECT doc_id, count(*) / max(size) AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY item) AS size FROM sought) JOIN held USING (shingle)
    GROUP BY doc_id, item HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""
