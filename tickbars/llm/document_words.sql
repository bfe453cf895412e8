-- Every row of documents with its words, cut at ASCII white space and with A-Z in lower case.
SELECT row_number() OVER (ORDER BY doc_id, text) AS doc, doc_id,
       regexp_extract_all(
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+'
       ) AS words
FROM documents
