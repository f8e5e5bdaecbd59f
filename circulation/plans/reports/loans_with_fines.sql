SELECT * FROM loans NATURAL JOIN catalogue NATURAL JOIN members NATURAL JOIN overdue_fines
