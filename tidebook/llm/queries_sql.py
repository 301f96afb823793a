"""What some of the queries return, in DuckDB's SQL over views named after the tables. The tests compare the two."""

TEXT_WITHOUT_BOILERPLATE = r"""
WITH pages AS (
    SELECT row_number() OVER () AS page, doc_id, source, text, count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT page, source, site_pages,
        unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM pages
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS line_pages FROM trimmed
), judged AS (
    SELECT *, bare <> '' AND line_pages >= 5 AND 100 * line_pages > site_pages AS dropped FROM counted
), cleaned AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
        count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped
    FROM judged GROUP BY page
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM pages LEFT JOIN cleaned USING (page)
"""

EXACT_NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS embedding FROM embeddings WHERE embedding IS NOT NULL
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.embedding, other.embedding) AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
