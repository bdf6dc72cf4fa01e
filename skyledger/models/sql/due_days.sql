-- Every day that should have been loaded.
SELECT DATE '2026-07-01' + range::INT AS due FROM range(DATE '2026-09-14' - DATE '2026-07-01')
