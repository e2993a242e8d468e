WITH $activity
SELECT * FROM activity
