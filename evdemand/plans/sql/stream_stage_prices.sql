-- needs: stage_grid_prices
-- After the stream drains, the staged table equals batch price staging.
SELECT * FROM stage_grid_prices
