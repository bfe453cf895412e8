-- A text's final carriage return forms one line end with the line feed that follows it in its file.
SELECT word, count(*) AS count
FROM (
    SELECT unnest(string_split(regexp_replace(regexp_replace(text, '\r$', ''),
                                              '\r\n|\r|\n', ' ', 'g'), ' ')) AS word
    FROM documents
)
GROUP BY ALL
