SELECT * FROM time_table
