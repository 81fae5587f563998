"""DuckDB reference SQL for the rating reports."""

TYPED_RATINGS = r"""
    SELECT nullif(rater_id, '') AS rater_id, nullif(movie_id, '') AS movie_id,
           CASE WHEN regexp_full_match(rating, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(rating AS DOUBLE)) THEN TRY_CAST(rating AS DOUBLE) END AS rating,
           CASE WHEN regexp_full_match(timestamp_epoch, ' *[+-]?\d+ *')
                AND TRY_CAST(timestamp_epoch AS BIGINT) BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(timestamp_epoch::BIGINT * 1000000) END AS "timestamp"
    FROM ratings
"""

TOP_TITLES_PER_GENRE = f"""
    SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY count("timestamp") DESC, title NULLS LAST)::INT
               AS title_rank,
           title, count("timestamp") AS qty_ratings, avg(rating) AS avg_rating
    FROM ({TYPED_RATINGS})
    JOIN (
        SELECT movie_id, nullif(title, '') AS title, unnest(list_distinct(string_split(genres, '|'))) AS genre
        FROM movies
    ) USING (movie_id)
    WHERE genre <> ''
    GROUP BY genre, title
    QUALIFY title_rank <= 10
"""
