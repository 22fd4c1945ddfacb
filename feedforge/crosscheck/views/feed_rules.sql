FROM (VALUES ('ds', 1, 1), ('fleet', 2, 1), ('cb', 3, 1), ('cp', 4, 7), ('parc', 5, 7), ('rl', 6, 7), ('sin', 7, 7))
t(feed, feed_order, header_row)
