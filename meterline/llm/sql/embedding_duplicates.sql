-- Every vector's links and group, from a comparison of all pairs.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(value), false) FOR value IN embedding])
      AND list_bool_or([value <> 0 FOR value IN embedding])
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other ON len(one.vector) = len(other.vector)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.9
), reached(vec_id, reached_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, partner FROM reached JOIN links ON links.vec_id = reached_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(reached_id) AS component_id, vec_id = min(reached_id) AS kept
FROM reached
GROUP BY vec_id
