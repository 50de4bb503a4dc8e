SELECT nconst, min(primaryName) AS primary_name FROM name_basics GROUP BY nconst
