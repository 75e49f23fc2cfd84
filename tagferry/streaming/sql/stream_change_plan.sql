SELECT * FROM change_plan
