-- uses: genre_summary_incremental
SELECT * FROM genre_summary_incremental
