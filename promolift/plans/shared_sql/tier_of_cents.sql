CASE WHEN priced = 0 THEN NULL WHEN cents >= 7000 * priced THEN 'Ouro' WHEN cents >= 4000 * priced THEN 'Prata'
     ELSE 'Bronze' END
