-- The entities read as their own type, and the columns of the tables among them.
SELECT * FROM readings WHERE read_as = own_type
