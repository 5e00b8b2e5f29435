"""DuckDB SQL equivalents of `queries`, run against views with the same names as the tables."""

NEAREST_BY_INNER_PRODUCT = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.weights, other.weights)::BIGINT AS score
    FROM quantised query JOIN quantised other ON query.vec_id != other.vec_id WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
