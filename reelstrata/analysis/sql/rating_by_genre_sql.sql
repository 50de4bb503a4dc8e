-- uses: rating_by_genre
SELECT * FROM rating_by_genre ORDER BY avg_rating DESC, genre
