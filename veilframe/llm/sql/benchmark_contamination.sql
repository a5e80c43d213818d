WITH items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words, least(len(words), 5) AS width
    FROM benchmark WHERE len(words) > 0
), sought AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles
    FROM (SELECT DISTINCT item_id, unnest([array_to_string(words[i:i + width - 1], ' ')
                                           FOR i IN range(1, len(words) - width + 2)]) AS shingle FROM items)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents)
), runs AS (
    SELECT doc_id, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed
), present AS (
    SELECT DISTINCT doc_id, array_to_string(run[1:width], ' ') AS shingle
    FROM runs JOIN (SELECT DISTINCT width FROM items) ON len(run) >= width
)
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
FROM sought JOIN present USING (shingle)
GROUP BY doc_id, item_id, item_shingles
HAVING 100 * count(*) >= 80 * item_shingles
