-- uses: dart_spread
SELECT * FROM dart_spread WHERE COLUMNS(*) IS NOT NULL
