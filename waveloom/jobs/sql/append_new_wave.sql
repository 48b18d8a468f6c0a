-- Store the core panel of the earlier years, add each released year from its own files, and return the table.
-- uses: explore_panel
SELECT * FROM explore_panel
