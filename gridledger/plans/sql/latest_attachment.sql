-- First attachment of each mail folder's latest message.
SELECT folder, message_id, received_at, attachments[1].name AS attachment_name,
       attachments[1].content AS attachment_content
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY folder ORDER BY received_at DESC, message_id DESC) AS rn
    FROM mail_messages
) WHERE rn = 1
