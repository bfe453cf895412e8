"""Jobs on archived candles without source ticks: maintenance, indicators, risk and market scans."""
