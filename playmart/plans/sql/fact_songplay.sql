SELECT * FROM songplay
