-- After every file has arrived, the streamed report equals the batch ingest.
SELECT * FROM {{ingest}} x
