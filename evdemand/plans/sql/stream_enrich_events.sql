-- needs: enrich_events
-- What the stream holds once its sources have drained: the batch result.
SELECT * FROM enrich_events
