SELECT * FROM sitting_totals
