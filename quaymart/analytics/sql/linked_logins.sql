WITH RECURSIVE uses AS (
    SELECT DISTINCT username, ip FROM hits WHERE username != '-'
), personal AS (
    FROM uses QUALIFY count(*) OVER (PARTITION BY ip) <= 20
), links AS (
    SELECT DISTINCT a.username AS one, b.username AS other FROM personal a JOIN personal b USING (ip)
), firsts(username, group_login) USING KEY (username) AS (
    SELECT DISTINCT username, username FROM uses
    UNION ALL
    SELECT other, min(f.group_login)
    FROM firsts f JOIN links ON one = f.username JOIN recurring.firsts known ON known.username = other
    WHERE f.group_login < known.group_login GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY group_login) AS group_size FROM firsts
