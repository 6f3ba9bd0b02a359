-- After the whole alert stream: the same requests as the batch decision.
SELECT * FROM ({{rollback_requests}})
