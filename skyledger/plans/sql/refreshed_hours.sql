-- Staging once every landed day has been replaced by its latest snapshot.
WITH incoming AS {{raw_rebuild}}, raw AS {{raw_with_incoming}}
SELECT * FROM {{staged_raw}}
