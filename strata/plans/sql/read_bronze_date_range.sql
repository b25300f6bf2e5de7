SELECT * FROM post_feed WHERE make_date(year, month, day) BETWEEN DATE '2024-03-10' AND DATE '2024-03-12'
