-- After the whole raw stream: the cleaned zone equals a batch clean of everything.
SELECT * FROM ({{clean_customers}})
