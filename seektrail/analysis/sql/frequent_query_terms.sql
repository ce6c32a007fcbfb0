-- uses: query_terms
SELECT term, count(*) AS queries
FROM (SELECT unnest(terms) AS term FROM query_terms)
GROUP BY term
HAVING count(*) * 500 >= (SELECT count(terms) FROM query_terms)
