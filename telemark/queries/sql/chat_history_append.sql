SELECT DISTINCT message_id, asked_at::TIMESTAMP AS timestamp,
       coalesce(session_id, md5(concat_ws('/', 'session', message_id, epoch_us(asked_at))))
           AS session_id,
       message AS user_message,
       coalesce(nullif(left(reply, 2000), ''), 'The assistant is unavailable.')
           AS assistant_response,
       coalesce(nullif(model_name, ''), 'none') AS model_used
FROM chat_messages
WHERE message <> ''
