SELECT date,
       max(close) FILTER (symbol = 'QOVX.WA') AS qovx,
       max(close) FILTER (symbol = 'ZULQ.WA') AS zulq,
       max(close) FILTER (symbol = 'VEXQ.WA') AS vexq,
       max(close) FILTER (symbol = 'JARQ.WA') AS jarq,
       max(close) FILTER (symbol = 'XOBL.WA') AS xobl,
       max(close) FILTER (symbol = 'QIMZ.WA') AS qimz,
       max(close) FILTER (symbol = 'WUXO.WA') AS wuxo,
       max(close) FILTER (symbol = 'YQEL.WA') AS yqel,
       max(close) FILTER (symbol = 'KZOV.WA') AS kzov,
       max(close) FILTER (symbol = 'UXQA.WA') AS uxqa,
       max(close) FILTER (symbol = 'FYZQ.WA') AS fyzq,
       max(close) FILTER (symbol = 'OQJU.WA') AS oqju,
       max(close) FILTER (symbol = 'NQYX.WA') AS nqyx
FROM sound_bars
GROUP BY date
HAVING coalesce(qovx, zulq, vexq, jarq, xobl, qimz, wuxo, yqel, kzov, uxqa, fyzq, oqju, nqyx) > 0
