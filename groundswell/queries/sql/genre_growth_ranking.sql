SELECT (row_number() OVER (ORDER BY median_total_pct_growth NULLS LAST, genre))::INT AS rank, *
FROM genre_growth
