TIMESTAMPTZ '2019-02-01 00:00:00+00'
