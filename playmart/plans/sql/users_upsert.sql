SELECT * FROM merged_users
