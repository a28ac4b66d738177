-- The pending buffer holds every line of every batch, repeats included.
SELECT seq, value FROM feed_lines
