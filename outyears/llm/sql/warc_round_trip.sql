SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
         ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[CAST('0b' || substr(bits, 5 * i + 1, 5) AS INT) + 1]
          FOR i IN range(32)], '') AS payload_digest,
       CASE WHEN page_id IS DISTINCT FROM first_id THEN 'revisit' ELSE 'response' END AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload,
             CAST(CAST(unhex(sha1(coalesce(html, ''))) AS BIT) AS VARCHAR) AS bits,
             min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
      FROM pages)
