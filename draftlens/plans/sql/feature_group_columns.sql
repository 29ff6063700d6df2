-- Named feature groups in training order.
WITH g("group", column_name, position) AS (VALUES
    ('encoded_picks', 'pick1_encoded', 0),
    ('encoded_picks', 'pick2_encoded', 1),
    ('encoded_picks', 'pick3_encoded', 2),
    ('encoded_picks', 'pick4_encoded', 3),
    ('encoded_picks', 'pick5_encoded', 4),
    ('historical_performance', 'winrate_pick1', 0),
    ('historical_performance', 'winrate_pick2', 1),
    ('historical_performance', 'winrate_pick3', 2),
    ('historical_performance', 'winrate_pick4', 3),
    ('historical_performance', 'winrate_pick5', 4),
    ('pick_frequency', 'count_pick1', 0),
    ('pick_frequency', 'count_pick2', 1),
    ('pick_frequency', 'count_pick3', 2),
    ('pick_frequency', 'count_pick4', 3),
    ('pick_frequency', 'count_pick5', 4),
    ('overall_performance', 'kills', 0),
    ('overall_performance', 'deaths', 1),
    ('overall_performance', 'assists', 2),
    ('overall_performance', 'team_kpm', 3),
    ('overall_performance', 'ckpm', 4),
    ('overall_performance', 'gspd', 5),
    ('overall_performance', 'gpr', 6),
    ('overall_performance', 'gamelength', 7),
    ('objectives', 'firstblood', 0),
    ('objectives', 'dragons', 1),
    ('objectives', 'elementaldrakes', 2),
    ('objectives', 'firstherald', 3),
    ('objectives', 'heralds', 4),
    ('objectives', 'barons', 5),
    ('objectives', 'firsttothreetowers', 6),
    ('objectives', 'firsttower', 7),
    ('objectives', 'firstbaron', 8),
    ('objectives', 'firstmidtower', 9),
    ('objectives', 'firstdragon', 10),
    ('objectives', 'turretplates', 11),
    ('economy', 'earned_gpm', 0),
    ('economy', 'goldat15', 1),
    ('economy', 'goldat20', 2),
    ('economy', 'goldat25', 3),
    ('economy', 'golddiffat15', 4),
    ('economy', 'golddiffat20', 5),
    ('economy', 'golddiffat25', 6),
    ('economy', 'xpdiffat20', 7),
    ('economy', 'xpdiffat25', 8),
    ('vision', 'wardsplaced', 0),
    ('vision', 'visionscore', 1),
    ('vision', 'wardskilled', 2),
    ('vision', 'controlwardsbought', 3),
    ('farm', 'cspm', 0),
    ('farm', 'minionkills', 1),
    ('farm', 'monsterkills', 2),
    ('farm', 'csat15', 3),
    ('farm', 'csdiffat15', 4),
    ('farm', 'csat20', 5),
    ('farm', 'csdiffat20', 6),
    ('farm', 'csat25', 7),
    ('farm', 'csdiffat25', 8),
    ('combat', 'damagetochampions', 0),
    ('combat', 'damagetakenperminute', 1),
    ('combat', 'damagemitigatedperminute', 2)
)
SELECT "group", column_name, position::INTEGER AS position FROM g
