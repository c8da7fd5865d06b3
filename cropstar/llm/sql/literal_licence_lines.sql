-- Each document's licences by five common notices, where a line has exactly these words.
WITH notices (line, licence) AS (
    VALUES ('All rights reserved.', 'All-Rights-Reserved'),
           ('Licensed under the Apache License, Version 2.0.', 'Apache-2.0'),
           ('Licensed under CC BY-NC 4.0.', 'CC-BY-NC-4.0'),
           ('This work is licensed under the GNU General Public License, version 3.', 'GPL-3.0'),
           ('Released under the MIT License.', 'MIT')
)
SELECT doc_id, coalesce(list(licence ORDER BY licence) FILTER (licence IS NOT NULL), []) AS licences
FROM documents LEFT JOIN notices ON list_contains(string_split(text, chr(10)), line)
GROUP BY doc_id
