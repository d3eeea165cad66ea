-- needs: stage_weather
-- After the stream drains, the staged table equals batch weather staging.
SELECT * FROM stage_weather
