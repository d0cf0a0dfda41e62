-- Each row once per stored model, its factors filled and capped as that model does.
(SELECT * EXCLUDE (profile), $unpacked
 FROM (SELECT * EXCLUDE ($factors),
              [least(greatest(x, terms[i].cap_low), terms[i].cap_high) FOR x, i IN $default_profile] AS profile
       FROM $input, $models))
