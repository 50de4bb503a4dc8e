-- uses: silver_director_bridge, silver_names
SELECT DISTINCT nconst, primary_name
FROM silver_director_bridge LEFT JOIN silver_names USING (nconst)
