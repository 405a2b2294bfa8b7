-- Every class type of account 1.
SELECT * FROM class_types WHERE accountId = 1
