SELECT count(*) AS fct_n, (SELECT count(*) FROM line) AS stg_n FROM sale HAVING fct_n <> (SELECT count(*) FROM line)
