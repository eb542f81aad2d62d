-- Each tweet's point as longitude and latitude.
SELECT id AS tweet_id, coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat FROM tweets
