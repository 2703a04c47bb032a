"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20"""

_TERMS_SQL = r"""regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"""

RANKED_DOCUMENTS_SQL = f"""
WITH postings AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents)
                  GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL),
corpus AS (SELECT count(*) AS documents, sum(n) AS total FROM lengths),
weights AS (SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
            FROM postings, corpus GROUP BY term, documents),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * documents // total)))) AS score
    FROM (SELECT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), corpus GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id,
       score::BIGINT AS score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
