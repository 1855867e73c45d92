-- Each live lab order's place in its series.
WITH RECURSIVE placed AS (
    SELECT * FROM labdata WHERE coalesce(deleteflag, 0) = 0
), links AS (
    SELECT reportid, (SELECT max(reportid) FROM placed earlier
                      WHERE earlier.itemid = o.itemid AND earlier.reportid < o.reportid
                          AND earlier.encounterid = nullif(o.prevencounterid, 0)) AS previousid
    FROM placed o
), series(reportid, previousid, firstid, depth) AS (
    SELECT reportid, previousid, reportid, 0 FROM links WHERE previousid IS NULL
    UNION ALL
    SELECT links.reportid, links.previousid, firstid, depth + 1 FROM series JOIN links
        ON links.previousid = series.reportid
)
SELECT *, count(*) OVER (PARTITION BY firstid) AS series_size FROM series
