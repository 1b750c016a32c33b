SELECT DATE '2015-09-01' AS FromDate__c, to_date AS ToDate__c, to_date AS ReportDate__c,
    stage AS FromStage__c, to_stage AS ToStage__c,
    regexp_replace(CAST(CAST(conversion_rate AS DECIMAL(18, 12)) AS TEXT), '(\.\d+?)0*$', '\1')
        AS ConversionRate__c,
    CAST(numerator AS TEXT) AS Numerator__c, CAST(denominator AS TEXT) AS Denominator__c,
    'Conversion_Rate__c' AS type
FROM latest_rates
