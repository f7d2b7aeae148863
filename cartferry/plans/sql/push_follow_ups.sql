-- uses: owed_follow_ups
SELECT *, true AS accepted FROM owed_follow_ups
