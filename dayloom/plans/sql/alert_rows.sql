-- Alert payloads whose body is a JSON object, with the fields the routing reads.
SELECT received_at,
       json_extract_string(body, '$.labels.alertname') AS alertname,
       json_extract_string(body, '$.labels.severity') AS severity,
       json_extract_string(body, '$.status') AS status,
       json_extract_string(body, '$.fingerprint') AS fingerprint
FROM alert_payloads
WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
