-- Every vector's links at a cosine of 0.9, and the smallest id that they lead to.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS linked
    FROM usable AS one JOIN usable AS other ON one.vec_id != other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.9
), reached(vec_id, linked) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.linked FROM reached JOIN links ON links.vec_id = reached.linked
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(linked) AS component_id,
    vec_id = min(linked) AS kept
FROM reached
GROUP BY vec_id
