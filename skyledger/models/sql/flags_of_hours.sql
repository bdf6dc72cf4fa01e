-- The flags of the enclosing statement's `hours`.
SELECT * FROM {{scores_of_hours}}
WHERE abs(z_score) >= 3 - 1e-9 AND comparable_obs_count >= 14
