SELECT * FROM peaks WHERE position <= 8
