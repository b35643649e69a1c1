-- Each booking once, values unchanged.
SELECT DISTINCT labtransid, refwo, laborcode, craft, transtype, transdate, enterdate,
       regularhrs, ot15, ot20, ot25
FROM labtrans
