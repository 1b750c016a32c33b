SELECT * FROM tracked
