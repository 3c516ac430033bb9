-- Every workbook attachment of every message, with its 1-based place in the message.
SELECT DISTINCT folder, message_id, received_at, CAST(position AS INTEGER) AS position, a.name AS name,
       CAST(octet_length(a.content) AS INTEGER) AS bytes, contains(a.name, '_rev') AS revised
FROM (
    SELECT folder, message_id, received_at, generate_subscripts(attachments, 1) AS position, unnest(attachments) AS a
    FROM mail_messages
)
WHERE ends_with(lower(a.name), '.xlsx')
