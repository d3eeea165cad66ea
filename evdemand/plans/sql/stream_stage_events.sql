-- needs: stage_charger_events
-- After the stream drains, the staged table equals batch staging over all messages.
SELECT * FROM stage_charger_events
