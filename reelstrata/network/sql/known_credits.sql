-- uses: silver_director_bridge
SELECT * FROM silver_director_bridge SEMI JOIN name_basics USING (nconst)
