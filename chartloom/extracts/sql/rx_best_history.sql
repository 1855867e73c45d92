-- The dosing version that fits each prescription best.
WITH versions AS (
    SELECT h.*, row_number() OVER (
        PARTITION BY oldrxid ORDER BY tier, coalesce(lasthistorydate, encdate) DESC NULLS LAST, id DESC
    ) AS place
    FROM (
        SELECT h.*, list_position([
            h.asmtid = rx.assessid, h.encounterid = rx.encounterid AND h.rxitemid = rx.itemid,
            h.encounterid = rx.encounterid, h.rxitemid = rx.itemid, true
        ], true) - 1 AS tier
        FROM assessment_rx_history h JOIN oldrxmain rx USING (oldrxid)
        WHERE coalesce(h.deleteflag, 0) = 0
    ) h
), reserves AS (
    SELECT * FROM versions WHERE rxformulationid <> 0 QUALIFY place = min(place) OVER (PARTITION BY oldrxid)
)
SELECT rx.oldrxid, best.id AS historyid, best.tier, best.doctorid, best.rxstrengthvalue AS strength,
    best.rxtakevalue AS take, best.rxroutevalue AS route, best.rxfrequencyvalue AS frequency,
    best.rxdurationvalue AS duration, best.rxdispensevalue AS dispense, best.rxrefillsvalue AS refills,
    if(trim(best.rxformulationvalue, ' ') <> '', best.rxformulationvalue, reserve.rxformulationvalue) AS formulation,
    if(best.rxformulationid <> 0, best.rxformulationid, reserve.rxformulationid) AS formulationid
FROM oldrxmain rx
LEFT JOIN versions best ON best.oldrxid = rx.oldrxid AND best.place = 1
LEFT JOIN reserves reserve ON reserve.oldrxid = rx.oldrxid
