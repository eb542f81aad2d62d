-- Every tweet record as stored.
SELECT * FROM tweets
